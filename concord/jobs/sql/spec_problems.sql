-- Spec rows that cannot run as written, one row per problem.
WITH s AS (SELECT *, trim(replace(source_extract, '&quote&', '''')) AS ex FROM etl_test_specs)
SELECT table_id, 'missing_field' AS problem FROM s
WHERE target_database IS NULL OR trim(target_database) = '' OR target_table IS NULL OR trim(target_table) = ''
   OR source_extract IS NULL OR trim(source_extract) = '' OR primary_keys IS NULL OR trim(primary_keys) = ''
   OR (NOT COALESCE(regexp_matches(ex, '(?i)^select\b'), FALSE)
       AND (source_database IS NULL OR trim(source_database) = '' OR source_schema IS NULL OR trim(source_schema) = ''))
UNION ALL
SELECT table_id, 'flag_not_boolean' FROM s WHERE test_flag IS NULL OR upper(rtrim(test_flag)) NOT IN ('TRUE', 'FALSE')
UNION ALL
SELECT table_id, 'empty_key' FROM s
WHERE primary_keys IS NOT NULL AND list_contains(list_transform(string_split(primary_keys, ','), lambda x: trim(x)), '')

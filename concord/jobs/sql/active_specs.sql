-- Spec rows enabled by their test flag.
SELECT * FROM etl_test_specs WHERE upper(rtrim(test_flag)) = 'TRUE'

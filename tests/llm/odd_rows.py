"""Rows that every operator must cope with, made up for the tests."""

WORDS = ("the river carries old stones down from hills where nobody lives and leaves them along its "
         "banks until the next flood takes a few further towards towns that use them for walls").split()


def prose(seed: int, n: int) -> str:
    """``n`` words in an order that depends on ``seed``."""
    return " ".join(WORDS[(seed * 7 + i * (seed % 5 + 1) + i * i % (seed + 3)) % len(WORDS)] for i in range(n))


def documents(spark):
    """Documents with nulls, repeated rows and ids, empty and long texts, and columns that clash with
    names the operators use themselves."""
    long = prose(3, 4000)
    rows = [(1, prose(1, 120), "en", "a", "x"), (2, prose(1, 120), "en", "b", "x"), (3, prose(2, 90), "en", None, None),
            (4, None, "en", "a", "x"), (5, "", None, "a", "x"), (6, " \n\t ", "de", "a", "x"), (7, long, "en", "a", "x"),
            (8, prose(1, 119) + " ende", "de", "b", "x"), (9, "ümlaut ß 日本 " + prose(5, 80), "de", "c", "x"),
            (9, "ümlaut ß 日本 " + prose(5, 80), "de", "c", "x"), (10, "same same " * 60, "en", "c", "x"),
            (11, "!!! ### 123", None, "", "x"), (12, prose(2, 90) + " and so on", "en", "d", "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, row string")


def empty(spark):
    return documents(spark).limit(0)

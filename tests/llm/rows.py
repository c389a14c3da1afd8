"""Small document tables for the tests. All texts are made up."""

from __future__ import annotations

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts: dict | list):
    """A documents table from texts, or from (doc_id, text) pairs."""
    pairs = list(texts.items()) if isinstance(texts, dict) else list(texts)
    rows = [(k, t, "en" if t else None, f"src{k}" if k else None, len(t) if t else None) for k, t in pairs]
    return spark.createDataFrame(rows, DOCS).repartition(3)


#: Null, empty, blank, non-ASCII, control characters, other white space, repeated rows, a null id.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "Élan vital, naïve café   x\n\n\nend\n"),
    (5, "tab\tsep \x1f\x85 é  　́ don't DON'T 123 <|endoftext|>"), (6, "日本語 の テキスト\r\nline"),
    (7, "same text twice"), (7, "same text twice"), (None, "no id"), (8, "x" * 5000), (9, "word " * 3000),
]

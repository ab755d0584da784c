"""Small document tables with odd rows."""

DDL = "doc_id long, text string, lang string, source string, n_chars long, value string"


def docs_frame(spark, texts, **columns):
    """Documents 0, 1, 2 ... with the given texts and columns; ``value`` clashes with names operators use inside."""
    rows = [(i, text, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["a.example"] * len(texts))[i],
             len(text or ""), "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DDL)


ODD_TEXTS = [None, "", " \n\t ", "word", "one two", "Straße übeR 1.2.3.4", "a b c " * 4000, "x" * 50_000, "9" * 30_000,
             "same text twice here", "same text twice here", " é…", "a.b@c." * 3000]

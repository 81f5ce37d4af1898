import pytest

#: Made-up texts with the odd cases that every operator must bear.
ODD_TEXTS = [None, "", " \n\t ", "word", "Ünï cödé ünï", "a b c d", "x " * 3000, "no break   line", "😀 token: abcdef1 😀", "tie tie tie tie"]


@pytest.fixture
def table(spark, tmp_path):
    """Write documents (and other tables) as Parquet and return the folder."""

    def write(texts, **others):
        rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
        for name, (data, kind) in others.items():
            spark.createDataFrame(data, kind).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


@pytest.fixture
def odd_texts():
    return list(ODD_TEXTS)

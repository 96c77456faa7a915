import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, score string, name string"


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts():
    """Made-up texts with odd ones among them: null, empty, blank, symbols, other scripts, very long, repeated."""
    long_text = " ".join(f"word{i % 97} the {i}" for i in range(9000))
    return [
        None, "", "   \n\t ", "a", "The cat sat.", "The  cat\tsat.", "ＴＨＥ Ⅷ 猫が座った。", "été <|endoftext|> x", "!!! *** ###",
        long_text, long_text + " end", "x" * 5000, "The cat sat.", "don't we'll 12 345 ‘quoted’", "\x1c\x85 odd spaces",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, texts, tmp_path_factory):
    """The texts as a documents table, with more columns whose names operators also use."""
    rows = [(i, t, None, None, None, "x", "y", "z") for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("docs") / "odd")
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

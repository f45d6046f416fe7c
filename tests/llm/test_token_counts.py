import os

import numpy as np

from tickfold.llm.token_counts import _encoding, attribute, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_boundary_rule():
    # Tokens of 3, 4, 2 and 5 bytes; sections of 5, 1, 0 and 8 bytes.
    assert attribute(np.array([3, 4, 2, 5]), np.array([0, 5, 6, 6, 14])).tolist() == [2, 0, 0, 2]
    assert attribute(np.array([], int), np.array([0, 0])).tolist() == [0]


def test_counts_add_up(spark):
    texts = ["one line", "two\nlines here\n", "\n\n\n  \n x", "é\n日本語 🙂\n", "", None, "a\r\nb <|endoftext|>", "word " * 30_000 + "\n" + "x" * 5000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, section int")
    got = count_tokens(docs, PATH).toPandas()
    encoding, _ = _encoding(open(PATH, "rb").read())
    for i, text in enumerate(texts):
        own = got[got["doc_id"] == i].sort_values("section")
        lines = (text or "").splitlines(keepends=True) if "\r" not in (text or "") else ["a\r\n", "b <|endoftext|>"]
        assert own["n_chars"].tolist() == [len(x) for x in lines or [""]]
        assert own["n_tokens"].sum() == len(encoding.encode_ordinary(text or ""))
    assert count_tokens(docs.limit(0), PATH).count() == 0

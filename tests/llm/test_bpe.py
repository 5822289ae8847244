import hashlib
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import bpe

LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def library_ids(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


def own_ids(text):
    return np.frombuffer(bpe.encoder(bpe.read_vocabulary()).encode(text), "<u4").tolist()


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=40) | st.text("aabinthe .'s\n", max_size=60) | st.text("éèßñÉİΣσ 1!", max_size=40))
def test_ids_equal_the_tokenizer_library(text):
    assert own_ids(text) == library_ids(text)


def test_special_strings_become_special_tokens():
    text = "one <|endoftext|>two<|startoftext|> <|endoftext"
    assert own_ids(text) == library_ids(text)


def test_documents_round_trip_with_odd_rows(spark):
    texts = {1: "The cat's 3 hats.", 2: None, 3: "", 4: "  \n\t ", 5: "same", 6: "same", 7: "long words " * 20_000, None: "x"}
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id long, text string, ids string")
    vocabulary = bpe.read_vocabulary()
    rows = {r.doc_id: r for r in bpe.tokenize(docs, vocabulary).withColumn("digest", F.sha2("ids", 256)).collect()}
    assert rows.keys() == texts.keys()
    for key, text in texts.items():
        ids = library_ids(text or "")
        assert rows[key].n_tokens == len(ids)
        assert rows[key].digest == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[key].decoded == LIBRARY.decode(ids, skip_special_tokens=False)
    assert bpe.tokenize(docs.limit(0), vocabulary).count() == 0

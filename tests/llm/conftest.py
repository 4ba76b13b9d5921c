import os

import pytest
from tokenizers import Tokenizer

from tabsift.llm.jobs import read_corpus
from tests.support import read_pandas, get_sample_dir


@pytest.fixture(scope="session")
def corpus_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def documents(spark, corpus_dir):
    return read_corpus(spark, corpus_dir)


@pytest.fixture(scope="session")
def texts(corpus_dir):
    """Return the sample texts keyed by document ID, read without Spark."""
    return read_pandas(corpus_dir, "documents").set_index("doc_id").text.to_dict()


@pytest.fixture(scope="session")
def numbered(frame):
    """Return a factory that builds a documents DataFrame from texts, using their indices as IDs."""
    return lambda texts: frame("doc_id bigint, text string", list(enumerate(texts)))


@pytest.fixture(scope="session")
def library_tokenizer():
    return lambda name: Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )

from base64 import b64decode
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from shelfwork.llm.queries import (
    BYTE_BPE_FILE,
    BYTE_RANKS_FILE,
    PIECE_MODEL_FILE,
    tokenizer_file,
)
from tests.llm import samples


@pytest.fixture(scope="session")
def bpe_path():
    return tokenizer_file(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def library_ids(bpe_path):
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def ranks_path():
    return tokenizer_file(BYTE_RANKS_FILE)


@pytest.fixture(scope="session")
def rank_library():
    """Return a function that loads a BPE rank file as a `tiktoken` encoding."""
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def load_encoding(path):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        return Encoding(
            "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    return load_encoding


@pytest.fixture(scope="session")
def piece_path():
    return tokenizer_file(PIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def processor(piece_path):
    return SentencePieceProcessor(model_file=piece_path)


@pytest.fixture(scope="session")
def clean_docs(spark):
    return spark.createDataFrame(samples.generate_corpus(240), samples.DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], samples.DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def odd_texts():
    """Return edge-case texts, including a duplicate and one that exceeds a task's text chunk size."""
    return [
        *samples.EDGE_CASE_TEXTS,
        "one",
        samples.generate_prose("sv", 180_000, seed=1),
        samples.generate_prose("ру", 300, seed=2),
    ]

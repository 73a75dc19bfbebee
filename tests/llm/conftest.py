import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nextread.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from nextread.llm.vocabularies import resolve_tokenizer_path


@pytest.fixture(scope="session")
def sample_documents(sample_folder):
    return (
        pq.read_table(f"{sample_folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )


@pytest.fixture(scope="session")
def library_ids():
    """A reference encoder that converts a full text to token ids using the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def piece_model():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))

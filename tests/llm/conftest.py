from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from stagewright.llm import bundles
from stagewright.llm.bpe import DEFAULT_VOCABULARY, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@pytest.fixture
def many_bundles(monkeypatch) -> None:
    """Lower the size limits so a small corpus spans many bundles and shards, like a large one."""
    monkeypatch.setattr(bundles, "BATCH_BYTES", 2000)
    monkeypatch.setattr(bundles, "SHARD_KEYS", 1000)

"""Fixtures for the training-data operators."""

from collections.abc import Callable

import pytest

from offerline.llm.vocabulary import read_ranks, build_text_encoder


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure({"spark.sql.shuffle.partitions": 3})


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks()


@pytest.fixture(scope="session")
def library_encode(ranks) -> Callable[[str], list[int]]:
    return build_text_encoder(ranks).encode_ordinary

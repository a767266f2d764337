"""Tests for loading the star schema into file and database targets."""

from dataclasses import replace
from unittest.mock import Mock

import pytest

from offerline.operators.cleaning import clean
from offerline.plans.warehouse import load_extract
from offerline.sources.csv import CsvExport


def test_rejects_output_paths_inside_extract_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="outside the extract"):
        load_extract(
            spark,
            str(tmp_path / "in"),
            Mock(),
            str(tmp_path / "in/export"),
            str(tmp_path / "quarantine"),
        )

import math

import numpy as np
import pandas as pd
import pytest

from tallyworks.plans.census import quality, sql
from tests.support import (
    assert_rows,
    source,
)


def test_domain_check_accepts_custom_allowed_values(spark, tables, tmp_path):
    data_dir = tables(
        census_records=[
            {"record_id": 1, "src_file": "train", "sex": " Female", "race": " Other"}
        ]
    )
    pd.DataFrame({"attribute": ["sex"], "value": ["Female"]}).to_parquet(
        tmp_path / "allowed"
    )
    violations = quality.census_domain_check(spark, data_dir, str(tmp_path / "allowed"))
    assert_rows(
        violations.where("reason != 'missing'"),
        [(1, "race", "train", "Other", "unlisted")],
    )


def evaluate_stump_condition(stump, pdf: pd.DataFrame) -> np.ndarray:
    values = pdf[stump.attribute].convert_dtypes()
    matches = (
        values <= stump.threshold
        if stump.category is None
        else values.astype("string") == stump.category
    )
    return matches.fillna(False).to_numpy(bool)


def predict_stump(stump, pdf: pd.DataFrame) -> np.ndarray:
    return np.where(evaluate_stump_condition(stump, pdf), stump.if_match, stump.if_not)

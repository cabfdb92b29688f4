"""Jobs notice that input files were rewritten, and tables without rows are no error."""

import shutil

import pyarrow.parquet as pq

from conftest import data_dir
from encore.plans.features import account_feature_table
from encore.plans.modelling import inputs_tag
from encore.plans.quality import validate_raw_inputs
from encore.session import output_root
from encore.sources.tables import RAW_TABLES, read_table


def _copy(tmp_path):
    for name in RAW_TABLES:
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_rewritten_input_rebuilds_features(spark, tmp_path):
    base = _copy(tmp_path)
    accounts = read_table(spark, base, "accounts").toArrow()
    assert account_feature_table(spark, base).count() == accounts.num_rows
    before = inputs_tag(spark, base, ("accounts",))
    pq.write_table(accounts.slice(0, 500), tmp_path / "accounts.parquet")
    assert account_feature_table(spark, base).count() == 500
    assert inputs_tag(spark, base, ("accounts",)) != before


def test_validation_of_an_empty_table(spark, tmp_path):
    base = _copy(tmp_path)
    pq.write_table(read_table(spark, base, "test_accounts").toArrow().slice(0, 0), tmp_path / "test_accounts.parquet")
    counts = {(r.table_name, r.outcome) for r in validate_raw_inputs(spark, base, f"{output_root(spark)}/empty-check").collect()}
    assert ("accounts", "kept") in counts and not any(t == "test_accounts" for t, _ in counts)

"""Header-CSV loaders: valid, incomplete and empty files."""

import os
import tempfile

from churnlens.sources.csv_io import read_payment_csv, read_user_csv

HEADER = ("user_id,archetype,city_tier,age_group,txn_d7,value_d7,txn_d14,value_d14,has_first_p2m_d14,"
          "first_p2m_day,cat_diversity,p2m_ratio,churned")


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="loader-test-")
    path = os.path.join(folder, "file.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_valid_user_file_fills_optional_columns(spark):
    # Made-up user rows; the file has no optional columns.
    path = _write(HEADER + "\n1,Regular,1,25-34,2,10.5,3,20.5,1,3,2,0.5,0\n2,,2,18-24,0,0,1,5,0,999,1,0.0,1\n")
    result = read_user_csv(spark, path)
    assert result.valid and len(result.warnings) == 2
    rows = {r["user_id"]: r for r in result.users.collect()}
    assert set(rows) == {1}
    assert rows[1]["age_group"] == "25-34" and rows[1]["total_txn"] == 3 and rows[1]["total_value"] == 20.5


def test_missing_label_column_is_invalid(spark):
    path = _write(HEADER.replace(",churned", "") + "\n1,Regular,1,25-34,2,10.5,3,20.5,1,3,2,0.5\n")
    result = read_user_csv(spark, path)
    assert not result.valid and "churned" in result.errors[0]


def test_header_only_file_is_invalid(spark):
    result = read_user_csv(spark, _write(HEADER + "\n"))
    assert not result.valid


def test_payment_file_infers_merchant_flag(spark):
    # Made-up payments without ids or a merchant flag.
    path = _write("user_id,day,category,value\n1,0,Groceries,10.0\n1,3,Peer Transfer,5.0\n2,20,Send money,1.0\n")
    result = read_payment_csv(spark, path)
    assert result.valid and any("is_p2m" in w for w in result.warnings)
    users = {r["user_id"]: r for r in result.users.collect()}
    assert users[1]["txn_d7"] == 2 and users[1]["p2m_ratio"] == 0.5 and users[1]["first_p2m_day"] == 0
    assert users[2]["first_p2m_day"] == 999 and users[2]["churned"] == 0 and users[2]["city_tier"] == 1

"""People merged from an identity text file, with the stored profiles of their keys."""

from __future__ import annotations

import pytest

from adtrail.plans import identity
from oracle import assert_same


def test_a_file_with_all_line_ends(spark, scratch_dir):
    """Made-up records; the second line joins the keys of the first and third."""
    with open(f"{scratch_dir}/people.txt", "w", newline="") as f:
        f.write("IMA\tLC01:2\tLC01:x\r\nMCB\tIMA\rMCB\tZP:1\tZP:-1\n\nLC09:5\n")
    profiles = spark.createDataFrame([("MCB", "LC01", 0.5), ("MCB", "LC01", 0.25), ("IMC", "CH1", 1.0), ("IMC", "IMA", 0.0)],
                                     "user_key string, tag string, weight double")
    merged = identity.merge_identity_file(spark, f"{scratch_dir}/people.txt", profiles, f"{scratch_dir}/out")
    assert sorted(map(tuple, merged.collect())) == [("IMA", "LC01", 2.75), ("IMA", "ZP", 0.0), ("IMC", "CH1", 1.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scratch_dir, folder):
    data_dir = str(data_root / folder)
    spark.read.parquet(f"{data_dir}/tagged_identities.parquet").select("value").write.text(f"{scratch_dir}/lines")
    merged = identity.merge_identity_file(spark, f"{scratch_dir}/lines", spark.read.parquet(f"{data_dir}/prior_profiles.parquet"), f"{scratch_dir}/out")
    assert_same(merged, data_dir, identity.PERSON_PROFILES_SQL)

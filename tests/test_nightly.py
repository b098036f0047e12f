"""The nightly run reads text files and writes the log, both reports and the profiles."""

from __future__ import annotations

from pathlib import Path

from adtrail.plans.nightly import nightly_run
from helpers import areas, log_line


def test_run_from_text_files(spark, scratch_dir):
    win = {"iseffective": 1, "isbilling": 1, "iswin": 1, "winprice": 500.0, "provincename": "P", "cityname": "C",
           "appid": "7", "imei": "a", "keywords": "sport|news", "adspacetype": 2}
    folder = Path(scratch_dir)
    (folder / "log.txt").write_text(log_line(win) + "\r\n" + log_line(win) + "\ntoo,short\n")
    (folder / "apps.txt").write_text("1\tOld\t\t\t7\n2\tNew\t\t\t7\n")
    (folder / "stop.txt").write_text("news\n")
    previous = spark.createDataFrame([("IMa", "gone", 2.0), ("IMA", "LC02", 4.0)], "user_key string, tag string, weight double")
    out = f"{scratch_dir}/out"
    profiles = nightly_run(spark, f"{folder}/log.txt", f"{folder}/apps.txt", f"{folder}/stop.txt",
                           areas(spark, [("wx4g0000", "centre")]), previous, 0.5, out)
    weights = {(r.user_key, r.tag): r.weight for r in profiles.collect()}
    assert weights["IMa", "gone"] == 1.0
    assert weights["IMA", "LC02"] == 4.0
    assert weights["IMA", "APPNew"] == 2.0
    assert weights["IMA", "Ksport"] == 2.0 and ("IMA", "Knews") not in weights
    assert spark.read.parquet(f"{out}/typed_log").count() == 2
    region = spark.read.json(f"{out}/region_funnel").first()
    assert (region.provincename, region.wins, region.spend) == ("P", 2, 1.0)
    assert spark.read.json(f"{out}/app_funnel").first().app_name == "New"

"""Event tagging: the tags a log row contributes to its user's profile.

Each rule family turns one row into an array of tag strings, using only
built-in expressions. A row's tag set is the union of the families, and a
tag counts once per row. The families use disjoint prefixes, so the union
is formed inside the row with no shuffle:

* row-local families are combined with array_distinct;
* keyword tokens (prefix "K") are de-duplicated inside the row and checked
  against the stop list by one join, which Spark broadcasts while the list
  is small.

Spaces inside tag literals are significant: these strings are stored keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.text import control_trim, non_empty
from adtrail.operators.apps import resolve_app_names
from adtrail.operators.geo import attach_business_area
from adtrail.session import stage_table

FAMILIES = ("slot", "app", "channel", "device", "region", "keyword", "business_area")

# Operating system tags by client code (1 Android, 2 iOS, 3 Windows Phone), and the fallback.
OS_TAGS = {1: "Android D00010001", 2: "IOS D00010002", 3: "WinPhone D00010003"}
OS_OTHER = " 其他 D00010004"
# Network types that keep their own name; every network tag ends with the same code.
NETWORK_NAMES = ["WIFI", "4G", "3G", "2G"]
NETWORK_OTHER = "其他"
NETWORK_CODE = " D00020001"
# Carrier tags by carrier name (China Mobile, China Unicom, China Telecom), and the fallback.
CARRIER_TAGS = {"移动": " D00030001", "联通": " D00030002", "电信": " D00030003"}
CARRIER_OTHER = " D00030004"

KEYWORD_MIN, KEYWORD_MAX = 3, 7


def _tags(*items: Column) -> Column:
    return F.array_compact(F.array(*items))


def slot_tags() -> Column:
    """LC0t for slot types 1-9, LCt from 10 up (LC100 stays whole); LN + slot name if non-empty."""
    t = F.col("adspacetype")
    name = F.col("adspacetypename")
    return _tags(F.when(t > 0, F.format_string("LC%02d", t)),
                 F.when(non_empty(name), F.concat(F.lit("LN"), name)))


def app_tags(app_name: str = "app_name") -> Column:
    """APP + the resolved app name (always one tag)."""
    return F.array(F.concat(F.lit("APP"), F.col(app_name)))


def channel_tags() -> Column:
    """CH + channel id if non-empty."""
    c = F.col("channelid")
    return _tags(F.when(non_empty(c), F.concat(F.lit("CH"), c)))


def device_tags() -> Column:
    """Operating system, network type and carrier: always three tags."""
    client = F.col("client")
    os_tag = F.lit(OS_OTHER)
    for code in sorted(OS_TAGS, reverse=True):
        os_tag = F.when(client == code, F.lit(OS_TAGS[code])).otherwise(os_tag)
    net = F.upper(F.col("networkmannername"))
    net_tag = F.concat(F.when(net.isin(*NETWORK_NAMES), net).otherwise(F.lit(NETWORK_OTHER)), F.lit(NETWORK_CODE))
    isp = F.col("ispname")
    isp_tag = F.lit(CARRIER_OTHER)
    for name, tag in CARRIER_TAGS.items():
        isp_tag = F.when(isp == name, F.lit(tag)).otherwise(isp_tag)
    return F.array(os_tag, net_tag, isp_tag)


def region_tags() -> Column:
    """ZP + province and ZC + city, each if non-empty (not trimmed)."""
    p, c = F.col("provincename"), F.col("cityname")
    return _tags(F.when(non_empty(p), F.concat(F.lit("ZP"), p)),
                 F.when(non_empty(c), F.concat(F.lit("ZC"), c)))


def business_area_tags(area: str = "business_area", per_character: bool = False) -> Column:
    """BS + the cell's business area if non-empty.

    per_character=True gives one tag per character of the name instead,
    which is how older profiles spelled these tags.
    """
    a = F.col(area)
    if per_character:
        chars = F.filter(F.split(F.coalesce(a, F.lit("")), ""), lambda ch: ch != "")
        return F.transform(chars, lambda ch: F.concat(F.lit("BS"), ch))
    return _tags(F.when(non_empty(a), F.concat(F.lit("BS"), a)))


def keyword_candidates() -> Column:
    """Distinct '|'-separated tokens whose trimmed length is 3 to 7 (stop words not yet removed)."""
    tokens = F.split(F.coalesce(F.col("keywords"), F.lit("")), r"\|", -1)
    usable = F.filter(tokens, lambda t: F.length(control_trim(t)).between(KEYWORD_MIN, KEYWORD_MAX))
    return F.array_distinct(usable)


def tag_rows(log: DataFrame, keep: Sequence[str], families: Sequence[str] = FAMILIES,
             apps: DataFrame | None = None, stop_words: DataFrame | None = None,
             areas: DataFrame | None = None, extra_rules: Sequence[Column] = (),
             per_character: bool = False, stop_scope: str = "token",
             weight: Column | None = None, zero_weight_tags: Column | None = None) -> DataFrame:
    """One row per (log row, distinct tag): the `keep` columns plus `tag`.

    families picks the rule families; apps, stop_words and areas are the
    side tables the app, keyword and business-area families need.
    extra_rules are further array<string> columns joined into the row's set.
    stop_scope="field" tests the stop list against the whole keywords field
    instead of each token.

    With `weight`, the output also has a `weight` column: the row's weight
    for its tags, and 0 for the extra `zero_weight_tags` (array<string>)
    emitted in the same pass.
    """
    unknown = set(families) - set(FAMILIES)
    if unknown:
        raise ValueError(f"unknown tag families: {sorted(unknown)}")
    rows = log
    if "app" in families:
        if apps is None:
            raise ValueError("the app family needs the app dictionary entries")
        rows = resolve_app_names(rows, apps)
    if "business_area" in families:
        if areas is None:
            raise ValueError("the business_area family needs the area dictionary")
        rows = attach_business_area(rows, areas)

    local: list[Column] = []
    if "slot" in families:
        local.append(slot_tags())
    if "app" in families:
        local.append(app_tags())
    if "channel" in families:
        local.append(channel_tags())
    if "device" in families:
        local.append(device_tags())
    if "region" in families:
        local.append(region_tags())
    if "business_area" in families:
        local.append(business_area_tags(per_character=per_character))
    local.extend(extra_rules)

    # Every candidate tag carries a stop-list probe: null for row-local tags,
    # the trimmed token (or the whole field) for keyword tags. One explode and
    # one join with the stop list then serve all families in a single pass.
    w = F.lit(1).cast("long") if weight is None else weight
    no_probe = F.lit(None).cast("string")
    items: list[Column] = []
    if local:
        merged = F.array_distinct(F.concat(*local)) if len(local) > 1 else F.array_distinct(local[0])
        items.append(F.transform(merged, lambda t: F.struct(t.alias("tag"), no_probe.alias("probe"), w.alias("weight"))))
    if zero_weight_tags is not None:
        items.append(F.transform(zero_weight_tags, lambda t: F.struct(
            t.alias("tag"), no_probe.alias("probe"), (w * 0).alias("weight"))))
    if "keyword" in families:
        if stop_words is None:
            raise ValueError("the keyword family needs the stop words")
        if stop_scope not in ("token", "field"):
            raise ValueError("stop_scope must be 'token' or 'field'")
        field = F.col("keywords")
        items.append(F.transform(keyword_candidates(), lambda k: F.struct(
            F.concat(F.lit("K"), k).alias("tag"),
            control_trim(k if stop_scope == "token" else field).alias("probe"), w.alias("weight"))))
    out_cols = [*keep, "tag"] + (["weight"] if weight is not None else [])
    candidates = F.concat(*items) if len(items) > 1 else items[0]
    exploded = rows.select(*keep, F.inline(candidates))
    if "keyword" not in families:
        return exploded.select(*out_cols)
    # Written out first: a join splits a hot key's rows only if its other side is not aggregated on the key.
    stop, _ = stage_table(rows.sparkSession, stop_words.select(F.col("word").alias("_stop")).where(
        F.col("_stop").isNotNull()).distinct(), "stop_words")
    checked = exploded.join(stop, exploded["probe"] == stop["_stop"], "left")
    return checked.where(F.col("_stop").isNull()).select(*out_cols)

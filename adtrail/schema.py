"""The ad log's fixed, positional schema and the device-id key rules.

The log is one flat table of 85 columns. Text ingest relies on the exact
position of every field, so the order below is part of the format.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 log columns in file order, with their stored types.
# (Spellings such as "adppprice", "uuidunknow" and "lomarkrate" are the
# real column names of the log format.)
LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "string"), ("advertisersid", "int"), ("adorderid", "int"),
    ("adcreativeid", "int"), ("adplatformproviderid", "int"), ("sdkversion", "string"),
    ("adplatformkey", "string"), ("putinmodeltype", "int"), ("requestmode", "int"),
    ("adprice", "double"), ("adppprice", "double"), ("requestdate", "string"),
    ("ip", "string"), ("appid", "string"), ("appname", "string"),
    ("uuid", "string"), ("device", "string"), ("client", "int"),
    ("osversion", "string"), ("density", "string"), ("pw", "int"),
    ("ph", "int"), ("long", "string"), ("lat", "string"),
    ("provincename", "string"), ("cityname", "string"), ("ispid", "int"),
    ("ispname", "string"), ("networkmannerid", "int"), ("networkmannername", "string"),
    ("iseffective", "int"), ("isbilling", "int"), ("adspacetype", "int"),
    ("adspacetypename", "string"), ("devicetype", "int"), ("processnode", "int"),
    ("apptype", "int"), ("district", "string"), ("paymode", "int"),
    ("isbid", "int"), ("bidprice", "double"), ("winprice", "double"),
    ("iswin", "int"), ("cur", "string"), ("rate", "double"),
    ("cnywinprice", "double"), ("imei", "string"), ("mac", "string"),
    ("idfa", "string"), ("openudid", "string"), ("androidid", "string"),
    ("rtbprovince", "string"), ("rtbcity", "string"), ("rtbdistrict", "string"),
    ("rtbstreet", "string"), ("storeurl", "string"), ("realip", "string"),
    ("isqualityapp", "int"), ("bidfloor", "double"), ("aw", "int"),
    ("ah", "int"), ("imeimd5", "string"), ("macmd5", "string"),
    ("idfamd5", "string"), ("openudidmd5", "string"), ("androididmd5", "string"),
    ("imeisha1", "string"), ("macsha1", "string"), ("idfasha1", "string"),
    ("openudidsha1", "string"), ("androididsha1", "string"), ("uuidunknow", "string"),
    ("userid", "string"), ("iptype", "int"), ("initbidprice", "double"),
    ("adpayment", "double"), ("agentrate", "double"), ("lomarkrate", "double"),
    ("adxrate", "double"), ("title", "string"), ("keywords", "string"),
    ("tagid", "string"), ("callbackdate", "string"), ("channelid", "string"),
    ("mediatype", "int"),
]

LOG_COLUMNS: list[str] = [name for name, _ in LOG_FIELDS]
N_LOG_FIELDS = len(LOG_FIELDS)

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

LOG_SCHEMA = T.StructType([T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in LOG_FIELDS])

NUMERIC_FIELDS: list[tuple[str, str]] = [(n, k) for n, k in LOG_FIELDS if k != "string"]

# Device id columns and the prefix each contributes to a key, in priority
# order: plain ids first, then their md5 forms, then their sha1 forms.
# The first non-empty one of a row is that row's user key.
ID_KEY_PREFIXES: list[tuple[str, str]] = [
    ("imei", "IM"), ("idfa", "DF"), ("mac", "MC"), ("androidid", "AD"), ("openudid", "OU"),
    ("imeimd5", "IMM"), ("idfamd5", "DFM"), ("macmd5", "MCM"), ("androididmd5", "ADM"), ("openudidmd5", "OUM"),
    ("imeisha1", "IMS"), ("idfasha1", "DFS"), ("macsha1", "MCS"), ("androididsha1", "ADS"), ("openudidsha1", "OUS"),
]

# The first five columns hold ids as they are; the others hold MD5 and SHA-1 hashes of such ids.
PLAIN_ID_PREFIXES, HASHED_ID_PREFIXES = ID_KEY_PREFIXES[:5], ID_KEY_PREFIXES[5:]

ID_COLUMNS: list[str] = [c for c, _ in ID_KEY_PREFIXES]

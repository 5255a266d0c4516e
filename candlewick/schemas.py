"""Fixed schemas of messages, ticks and landed snapshots.

Numeric tick fields are doubles; 32-bit float arithmetic, as legacy tick tables
used, is available separately (see ``operators.pricing.cross_rate_float32``).
"""

from pyspark.sql import types as T

# Decoded coin tick: a coin's price and market cap in a quote currency.
COIN_FIELDS = ["cmp_symbol", "cmp_base", "cmp_quote", "cmp_price", "cmp_market_cap", "cmp_last_updated"]
# Decoded FX tick: the price of one currency (the base, USDT) in another.
FX_FIELDS = ["wallex_symbol", "wallex_base", "wallex_quote", "wallex_price", "wallex_last_updated"]

COIN_TICK = T.StructType([
    T.StructField("cmp_symbol", T.StringType()),
    T.StructField("cmp_base", T.StringType()),
    T.StructField("cmp_quote", T.StringType()),
    T.StructField("cmp_price", T.DoubleType()),
    T.StructField("cmp_market_cap", T.DoubleType()),
    T.StructField("cmp_last_updated", T.TimestampType()),
])

FX_TICK = T.StructType([
    T.StructField("wallex_symbol", T.StringType()),
    T.StructField("wallex_base", T.StringType()),
    T.StructField("wallex_quote", T.StringType()),
    T.StructField("wallex_price", T.DoubleType()),
    T.StructField("wallex_last_updated", T.TimestampType()),
])

# Wire form used while decoding: times stay text so that their format can be
# checked before conversion (an offset-less time must not be read in a local zone).
COIN_WIRE = T.StructType([f if f.name != "cmp_last_updated" else T.StructField(f.name, T.StringType())
                          for f in COIN_TICK.fields])
FX_WIRE = T.StructType([f if f.name != "wallex_last_updated" else T.StructField(f.name, T.StringType())
                        for f in FX_TICK.fields])

# A message as a Kafka source delivers it (and as the landed message logs store it).
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# A landed HTTP response of either API.
SNAPSHOT = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Fields of a listings response body that the engine reads. Numbers are read as
# doubles, so a quoted number is null; cmc_rank is read as an integer, so a
# fractional or quoted rank is null. Names and text prices are read as variants,
# which tell text from numbers.
LISTING_QUOTE = T.StructType([
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("last_updated", T.StringType()),
])
LISTING = T.StructType([
    T.StructField("symbol", T.VariantType()),
    T.StructField("cmc_rank", T.LongType()),
    T.StructField("quote", T.MapType(T.StringType(), LISTING_QUOTE)),
])
LISTINGS_BODY = T.StructType([T.StructField("data", T.ArrayType(LISTING))])

# Fields of an FX exchange response body that the engine reads.
FX_MARKET = T.StructType([
    T.StructField("symbol", T.VariantType()),
    T.StructField("baseAsset", T.VariantType()),
    T.StructField("quoteAsset", T.VariantType()),
    T.StructField("stats", T.StructType([T.StructField(c, T.VariantType()) for c in ("lastPrice", "bidPrice", "askPrice")])),
])
FX_BODY = T.StructType([
    T.StructField("result", T.StructType([
        T.StructField("symbols", T.MapType(T.StringType(), FX_MARKET)),
    ])),
])

# Columns of the priced tick table (the join output).
PRICED_COLUMNS = ["cmp_base", "cmp_quote", "cmp_price", "cmp_market_cap", "cmp_last_updated",
                  "wallex_base", "wallex_quote", "wallex_price", "wallex_last_updated",
                  "base_price_tmn", "partition_key"]

CANDLE_COLUMNS = ["base", "quote", "window_start", "window_end", "open_price", "close_price",
                  "max_price", "min_price", "avg_price", "partition_key"]

MARKET_CAP_COLUMNS = ["cmp_last_updated", "cmp_quote", "total_market_cap", "partition_key"]

CANDLE = ("base string, quote string, window_start timestamp, window_end timestamp, open_price double, "
          "close_price double, max_price double, min_price double, avg_price double, partition_key date")

MARKET_CAP = "cmp_last_updated timestamp, cmp_quote string, total_market_cap double, partition_key date"

# The tick table as stored: partitioned by UTC day and coin. Reading it with
# this schema keeps partition values typed as written (a coin symbol that
# looks like a number stays text).
PRICED_TICK = T.StructType([
    T.StructField("cmp_quote", T.StringType()),
    T.StructField("cmp_price", T.DoubleType()),
    T.StructField("cmp_market_cap", T.DoubleType()),
    T.StructField("cmp_last_updated", T.TimestampType()),
    T.StructField("wallex_base", T.StringType()),
    T.StructField("wallex_quote", T.StringType()),
    T.StructField("wallex_price", T.DoubleType()),
    T.StructField("wallex_last_updated", T.TimestampType()),
    T.StructField("base_price_tmn", T.DoubleType()),
    T.StructField("partition_key", T.DateType()),
    T.StructField("cmp_base", T.StringType()),
])

"""Fixed schemas of the topics and tables. Nothing is inferred from the data."""

from pyspark.sql import types as T

# A keyed topic as stored: partition, offset, record time, key and value.
TOPIC = T.StructType([
    T.StructField("part_id", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# The reading payload, every field read as text first so that numbers sent as
# strings and unparseable numbers can be told apart (see functions.codec).
READING_JSON = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("temperature", T.StringType()),
    T.StructField("voltage", T.StringType()),
])

AVERAGE_JSON = T.StructType([
    T.StructField("average", T.StringType()),
    T.StructField("start", T.StringType()),
    T.StructField("end", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])

SUBMISSIONS = T.StructType([
    T.StructField("submit_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("voltage", T.DoubleType()),
])

ALLOW_FILE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Decoded reading, as every reading query returns it.
READING_COLUMNS = ["part_id", "seq", "ts", "key", "id", "temperature", "voltage"]

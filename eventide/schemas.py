"""Record schemas, in wire order.

Messages carry comma-joined text; these are the typed forms they decode into.
"""

from pyspark.sql import types as T

TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]

# A message topic: the broker's own columns.
TOPIC = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

USER_FIELDS = ["id", "first_name", "last_name", "email", "gender",
               "ip_address", "address"]
PURCHASE_FIELDS = ["uid", "credit_card", "invoice_address", "price",
                   "product", "timestamp"]
ORDER_FIELDS = ["uid", "address", "product", "timestamp"]

USER = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("address", T.StringType()),
])

PURCHASE = T.StructType([
    T.StructField("uid", T.IntegerType()),
    T.StructField("credit_card", T.LongType()),
    T.StructField("invoice_address", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

TRANSPORT_ORDER = T.StructType([
    T.StructField("uid", T.IntegerType()),
    T.StructField("address", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

AVERAGE = T.StructType([
    T.StructField("uid", T.LongType(), False),
    T.StructField("average", T.DoubleType()),
])

# One audit record per emitted transport order.
AUDIT = T.StructType([
    T.StructField("log_timestamp", T.TimestampType()),
    T.StructField("environment", T.StringType()),
    T.StructField("application_name", T.StringType()),
    T.StructField("domain_key", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("company", T.IntegerType()),
    T.StructField("branch", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("uid", T.IntegerType()),
    T.StructField("product", T.StringType()),
])

# A line file as a table: one row per line with its position.
LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

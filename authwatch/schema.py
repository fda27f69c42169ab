"""Column names, schemas and fixed vocabularies of the login data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields of a delivered login line, in file order; files bind them
# by position, never by header name.
LOGIN_FIELDS = ["timestamp", "username", "location", "ip_address", "port", "protocol", "login_status"]

# Stored login table columns (port is still the text as sent).
ATTEMPT_COLUMNS = [
    "attempt_id", "source", "timestamp", "username", "location",
    "ip_address", "port", "protocol", "login_status", "received_at",
]

# Names that guessing tools try first.
COMMON_USERNAMES = ["admin", "root", "user", "test"]

# Protocols of the login front ends and their standard ports.
PROTOCOL_PORTS = {"HTTP": 80, "HTTPS": 443, "FTP": 21, "SSH": 22}
PROTOCOLS = list(PROTOCOL_PORTS)

# The nine window features, in the order of the feature vector. The rate sits
# fifth in the vector.
WINDOW_FEATURES = [
    "failed_attempts", "unique_ips", "unique_usernames", "unique_ports",
    "failed_attempts_rate", "http_fails", "https_fails", "ftp_fails", "ssh_fails",
]

IP_FEATURES = ["failed_attempts", "successful_attempts"]

# Labels: -1 is an anomaly, 1 is normal.
ANOMALY = -1
NORMAL = 1

TYPED_LOGIN_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("username", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("login_status", T.StringType()),
])

# Default detector parameters (setting 1 of the settings table).
DEFAULTS = {
    "contamination": 0.01,
    "random_state": 42,
    "seq_length": 10,
    "time_window_s": 30,
    "threshold_percentile": 95.0,
    "epochs": 10,
    "train_fraction": 0.8,
    "val_fraction": 0.2,
    "hidden_units": 50,
    "n_trees": 100,
    "max_samples": 256,
}

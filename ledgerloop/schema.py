"""Column roles of a transaction batch and of the model's feature frame."""

from __future__ import annotations

# The eleven columns a batch file must carry, in their declared order.
INGEST_COLUMNS = [
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
]

# Columns that must parse as numbers, hold text, or hold a 0/1 flag.
NUMERIC_INPUT_COLUMNS = ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
TEXT_INPUT_COLUMNS = ["type", "nameOrig", "nameDest"]
FLAG_INPUT_COLUMNS = ["isFraud", "isFlaggedFraud"]

# The columns a training batch needs (reported sorted) and a monitoring batch needs (in this order).
TRAINING_COLUMNS = [
    "step", "type", "amount", "oldbalanceOrg", "newbalanceOrig",
    "oldbalanceDest", "newbalanceDest", "isFlaggedFraud", "isFraud",
]
MONITORING_COLUMNS = [
    "step", "amount", "oldbalanceOrg", "newbalanceOrig",
    "oldbalanceDest", "newbalanceDest", "isFlaggedFraud", "isFraud",
]

# The four engineered balance features.
BALANCE_FEATURES = [
    "origin_balance_delta", "destination_balance_delta",
    "origin_balance_error", "destination_balance_error",
]

# The eleven numeric model features, in the model's order, and the one categorical feature.
RAW_NUMERIC_FEATURES = [
    "step", "amount", "oldbalanceOrg", "newbalanceOrig",
    "oldbalanceDest", "newbalanceDest", "isFlaggedFraud",
]
NUMERIC_FEATURES = RAW_NUMERIC_FEATURES + BALANCE_FEATURES
CATEGORICAL_FEATURES = ["type"]
LABEL = "isFraud"

# Columns of a landed transaction row.
TXN_COLUMNS = [
    "batch_id", "line_no", "step", "type", "amount", "nameOrig", "oldbalanceOrg",
    "newbalanceOrig", "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
]

# Raw upload line columns: every header name a file may carry.
UPLOAD_LINE_COLUMNS = INGEST_COLUMNS + ["channel"]

"""Domain constants: status codes, limits and verdict codes.

The numeric codes are part of the data contract with downstream systems, so
they keep their historical values.
"""

# Card statuses with a rule attached: 1 in stock, 5 sold, 9 archived, 10 defective.
CARD_IN_STOCK = 1
CARD_SOLD = 5
CARD_ARCHIVED = 9
CARD_DEFECTIVE = 10

# Request statuses.
REQ_UNKNOWN = 0
REQ_ACCEPTED = 100
REQ_APPROVED = 150
REQ_IN_PROGRESS = 200
REQ_COMMITTED = 300
REQ_PAUSED = 350
REQ_CANCELLED = 400
REQ_ACTIVATING = 500
REQ_ACTIVATED = 600

# Payment types: 1 bank transfer, 2 cash, 3 other.
PAY_BANK = 1
PAY_CASH = 2

# Length of a bank account number after trimming.
BANK_ACCOUNT_LENGTH = 23

# Largest range a single check accepts, in cards.
MAX_RANGE_SIZE = 10_000

# Activation queue: default batch size and its cap; lease and retry gaps in
# seconds; wait before completion is checked, in seconds.
LEASE_BATCH_DEFAULT = 10
LEASE_BATCH_CAP = 100
LEASE_SECONDS = 30
RETRY_GAP_SECONDS = 30
SETTLE_SECONDS = 5

# Valid phone numbers for activation (8 digits).
PHONE_MIN = 66_000_000
PHONE_MAX = 69_999_999

# Session retention in days.
SESSION_RETENTION_DAYS = 7

# Users whose first touch of a request marks it as a test request.
DEVELOPER_USER_IDS = (1001, 1002, 1003)

# Roles known to the workflow; ADMIN implies every one of them.
ROLES = ("SECURITY", "FINANCE", "SALES", "IT")
ADMIN_ROLE = "ADMIN"

# Result code of a successful card activation.
ACTIVATION_OK = "0"

# Range list parse codes.
PARSE_OK = 0
PARSE_NO_TOKEN = 20002
PARSE_BAD_BOUNDS = 20003
PARSE_NOT_A_NUMBER = 20991

# Range check codes, in the order the rules apply.
CHECK_NO_ROLE = 10109
CHECK_INVERTED = 10002
CHECK_TOO_LARGE = 10003
CHECK_NO_CARDS = 10001
CHECK_COUNT_MISMATCH = 10012
CHECK_NOT_REFUNDABLE = 10006
CHECK_UNBATCHED = 10007
CHECK_MIXED_BATCHES = 10081
CHECK_MIXED_FRAUD_BATCHES = 10082
CHECK_BATCH_DISAGREES = 10083
CHECK_NO_PRICE_BATCH = 10991
CHECK_ZERO_PRICE = 10091
CHECK_CLAIMED = 10101

# Range check actions.
ACTION_ASKED = 300
ACTION_PASS_CLEAN = 400
ACTION_PASS_FRAUD = 410
ACTION_PASS_MIXED = 420
ACTION_REFUSED_STATUS = 651
ACTION_REFUSED = 1001

# Request creation codes.
CREATE_NO_SALES_ROLE = 20014
CREATE_OVERLAPS_LIVE = 20011
CREATE_SELF_OVERLAP = 20004
CREATE_BAD_ACCOUNT = 20005
CREATE_NO_BANK = 20006
CREATE_NO_FACE_VALUE = 20007
CREATE_RECONCILE_FAILED = 20012

# Request change codes.
CHANGE_NO_REQUEST = 30991
CHANGE_NOTHING = 30001
CHANGE_STILL_CANCELLED = 30021
CHANGE_SAME_STATUS = 30022
CHANGE_CASH_IN_PROGRESS = 30002
CHANGE_NO_BANK = 30003
CHANGE_BAD_ACCOUNT = 30032
CHANGE_NO_EDGE = 30004
CHANGE_NEEDS_SECURITY = 30034
CHANGE_NEEDS_FINANCE = 30035
CHANGE_NEEDS_SALES_OR_FINANCE = 30036
CHANGE_NEEDS_SALES = 30037
CHANGE_REOPEN_CONFLICT = 30011
CHANGE_WRITE_OFF_FAILED = 30051
CHANGE_RESTORE_FAILED = 30052

# Write-off codes.
WRITE_OFF_NO_RANGES = 50901
WRITE_OFF_SHORT = 50915
WRITE_OFF_RESTORE_SHORT = 50916

# Card ledger code.
LEDGER_HELD_ELSEWHERE = 60001

# Activation planning codes.
ACT_BAD_PHONE = 70006
ACT_UNKNOWN_PHONE = 70007
ACT_SWITCHED_OFF = 70099
ACT_OVERLAP = 70008
ACT_TOO_SOON = 70005
ACT_NOT_APPROVED = 70003
ACT_DONE = 70004
ACT_NOT_SOLD = 70002
ACT_QUEUED_ELSEWHERE = 70001

# Range reconciliation codes.
RECONCILE_NO_SESSION = 82001
RECONCILE_MISMATCH = 82002

# Session staging codes.
STAGE_UNKNOWN_SESSION = 81002
STAGE_STALE_LOGON = 81003
SESSION_UNUSABLE = -98003

# Request status names and codes, in status order.
REQUEST_STATUS_NAMES = (
    (0, "unknown", "UNKNOWN"),
    (100, "accepted", "ACCEPTED"),
    (150, "approved", "APPROVED"),
    (200, "in progress", "IN_PROGRESS"),
    (300, "committed", "COMMITTED"),
    (350, "paused", "PAUSED"),
    (400, "cancelled", "CANCELED"),
    (500, "activating", "ACTIVATING"),
    (600, "activated", "ACTIVATED"),
)

# Payment type names.
PAYMENT_TYPE_NAMES = ((1, "bank transfer"), (2, "cash"), (3, "other"))

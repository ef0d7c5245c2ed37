"""Fixed values of the transaction domain."""

# The five spending categories shown in the monthly report, in report order.
REPORT_CATEGORIES = (
    "Groceries",
    "Takeaway/Fastfood",
    "Cafe",
    "Fuel",
    "Health/Pharmacy",
)

# Every label the upstream rules are expected to emit; anything else is non-standard.
KNOWN_LABELS = REPORT_CATEGORIES + ("Utilities", "Transfer", "Other")

# The rule label meaning "no rule matched"; such lines form the unlabelled pool.
UNLABELLED = "Other"

# Defaults of the training split.
DEFAULT_SEED = 42
DEFAULT_TEST_SIZE = 0.1

# Token budget per text, start and end markers included.
DEFAULT_MAX_LENGTH = 512

# Special pieces of a WordPiece vocabulary.
PAD, UNK, CLS, SEP = "[PAD]", "[UNK]", "[CLS]", "[SEP]"

# Lines posted more than this many days after the transaction date are late.
LATE_AFTER_DAYS = 7

# Model run used for review and relabelling when none is named.
DEFAULT_RUN_ID = 9100000000000000014

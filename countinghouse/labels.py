"""Labels used by the bank's source systems. Matching is exact, including case and whitespace."""

# Ledger entry types.
CREDIT = "Credit"
WITHDRAWAL = "Withdrawal"

# Ledger operations.
CASH_CREDIT = "Credit in cash"
INTEREST_CREDIT = "Interest Credit"
ELECTRONIC_TRANSFER = "Electronic funds transfer (EFT)"
CASH_WITHDRAWAL = "Withdrawal in cash"
REMITTANCE = "Remittance to Another Bank"
CARD_WITHDRAWAL = "Credit card withdrawal"
OPERATIONS = (
    CASH_CREDIT,
    INTEREST_CREDIT,
    ELECTRONIC_TRANSFER,
    CASH_WITHDRAWAL,
    REMITTANCE,
    CARD_WITHDRAWAL,
)

# The standard purposes of ledger entries. Anything else is free text.
LOAN_PAYMENT = "Loan payment"
PURPOSES = (
    "Household",
    "Insurance",
    "Utilities",
    "Leasing",
    LOAN_PAYMENT,
    "Wages",
    "Interest",
    "Invoice",
    "Private transfer",
)

# Loan statuses: A = closed, repaid; B = closed, unpaid; C = active, current; D = active, in arrears.
LOAN_STATUSES = ("A", "B", "C", "D")
BAD_LOAN_STATUSES = ("B", "D")

MALE = "Male"
FEMALE = "Female"
OWNER = "Owner"
SALARY_ACCOUNT = "Salary account"

# Campaign offers and client responses.
OFFERS = ("EFT", "Digital wallet", "Service package", "Automatic payments")
ADOPTED = "Adopted"
DECLINED = "Declined"

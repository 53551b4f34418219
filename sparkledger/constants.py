"""Business constants of the Turkish uniform chart of accounts.

These values define the accounting rules; they are kept together so a team
can review or override them in one place.
"""

# Contra asset main accounts (reduce the asset side of the balance sheet).
CONTRA_ASSETS = (103, 119, 122, 129, 158, 241, 244, 247, 257, 268, 278, 299)

# Contra liability and equity main accounts.
CONTRA_FUNDING = (322, 591)

# Every main account flagged as contra in the chart.
CONTRA_ACCOUNTS = CONTRA_ASSETS + CONTRA_FUNDING

# Funding-side accounts that an opening entry debits instead of credits.
OPENING_DEBIT_FUNDING = (322, 501, 580, 591)

# Accumulated depreciation main accounts.
ACCUMULATED_DEPRECIATION = (257, 268, 278)

# VAT rates a sale, purchase or delivery may carry, in percent.
VAT_RATES = (0, 1, 10, 18, 20)
DEFAULT_VAT_RATE = 20

# Corporate tax rate applied at the close and in the income statement.
TAX_RATE = "0.22"

# Period-close cost reflection: (cost account, reflection account, target account).
REFLECTION_TRIPLES = (("760", "761", "631"), ("770", "771", "632"), ("780", "781", "660"))

# Reflection accounts left out of the closing preview.
REFLECTION_ACCOUNTS = ("761", "771", "781")

# VAT accounts: 190 carried-forward VAT, 191 input VAT, 360 tax payable, 391 output VAT.
VAT_ACCOUNTS = ("190", "191", "360", "391")

# Advances and deposits given (126, 159) and received (326, 340).
ADVANCE_ACCOUNTS = ("126", "159", "326", "340")
ADVANCE_ASSET_ACCOUNTS = ("126", "159")

# Accrual categories by main account.
ACCRUAL_CATEGORIES = (
    (180, "prepaid_expense"), (280, "prepaid_expense"),
    (181, "accrued_income"), (281, "accrued_income"),
    (380, "deferred_income"), (480, "deferred_income"),
    (381, "accrued_expense"), (481, "accrued_expense"),
)

# Receivable and payable accounts that carry a counterparty balance.
COUNTERPARTY_ACCOUNTS = ("120", "121", "320", "321")

# Cash and bank accounts.
CASH_ACCOUNTS = ("100", "102")

# Turkish letters and their plain ASCII equivalents.
TURKISH_LETTERS = "İığĞüÜşŞöÖçÇ"
ASCII_LETTERS = "IigGuUsSoOcC"

# Liquidity thresholds for a 'secure' status.
SECURE_CURRENT_RATIO = "1.5"
SECURE_QUICK_RATIO = "1.0"

# Number of steps on the period-close checklist.
CHECKLIST_STEPS = 12

# Document kinds the posting engine accepts.
DOCUMENT_KINDS = (
    "sale", "purchase", "simple", "compound", "opening",
    "doubtful_provision", "doubtful_collection", "doubtful_writeoff",
    "note_receivable_renewal", "note_to_bank", "note_bank_collection",
    "note_cash_collection", "note_payable_renewal", "note_endorsement",
    "security_buy", "security_sell", "memo_open", "memo_close",
    "prepaid_expense", "accrued_expense", "deferred_income", "accrued_income",
    "long_term_loan", "debt_reclassification", "severance_provision",
    "long_term_repayment", "advance", "deposit", "asset_sale", "stock_count",
)

# Foreign-currency revaluation: cash, receivables, payables and loans; exchange gains and losses.
REVALUED_ACCOUNTS = (100, 102, 120, 121, 300, 320, 321, 400)
EXCHANGE_GAIN, EXCHANGE_LOSS = "646", "656"

# First digits of the main accounts whose cash flows count as investing and as financing; all others are operating.
INVESTING_PREFIXES = ("11", "2")
FINANCING_PREFIXES = ("30", "40", "5")

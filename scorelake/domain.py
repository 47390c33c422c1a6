"""Column names and business constants shared by the lender's jobs."""

# Feature columns of the loan classifier, in model input order.
RAIN = "final_precipitation"
PH = "ph_level"
NITROGEN = "nitrogen_content"
ORGANIC_MATTER = "organic_matter"
FEATURES = (RAIN, PH, NITROGEN, ORGANIC_MATTER)

YIELD = "avg_yield"
SCORE = "credit_score"
LABEL = "loan_status"
SAMPLE_KEY = "sample_id"

# Loan statuses in alphabetical order, which is also the order of their class indices.
HIGH_RISK = "HIGH_RISK"
PREMIUM = "PREMIUM_ELIGIBLE"
STANDARD = "STANDARD_ELIGIBLE"
STATUSES = (HIGH_RISK, PREMIUM, STANDARD)

# Points for the portfolio's best value of each input, and the score to exceed for each status.
SCORE_WEIGHTS = {YIELD: 40, RAIN: 30, PH: 30}
STATUS_THRESHOLDS = {PREMIUM: 80, STANDARD: 50}

SEED = 42

"""Default business settings for the jobs. Callers can override them."""

from datetime import date, datetime

# Dealer number under which the lender's ledger posts the servicer's feed.
DEALER = "27506"

# The client system that is invoiced per location, and the division that serves it.
INVOICED_INSTANCE = 11
INVOICED_DIVISION = 5

# The branches that have moved to mileage-band rates.
RERATED_BRANCHES = tuple(range(13))

# Accounting calendar for autumn 2017. Jobs that replay that season use these fixed dates so that
# their results don't depend on the run date.
CLOSE_DATE = date(2017, 11, 6)
AGING_DATE = date(2017, 12, 4)
TRAINED_THROUGH = date(2017, 11, 4)
LOAD_CUTOFFS = (datetime(2017, 10, 1), datetime(2017, 11, 1), datetime(2017, 12, 1))
SUBMISSION_CUTOFFS = (
    datetime(2017, 10, 2),
    datetime(2017, 11, 6),
    datetime(2017, 12, 4),
    None,
)

# Autumn 2017 rates as (branch, band, start date, price). A null branch applies to all branches.
_BANDS = ("miles_0_201", "miles_201_251", "miles_251_301")
RATE_CARD = (
    *[
        (None, band, date(2017, 9, 3), price)
        for band, price in zip(_BANDS, (430, 490, 555))
    ],
    *[
        (branch_id, band, date(2017, 11, 1), price)
        for branch_id in RERATED_BRANCHES
        for band, price in zip(_BANDS, (450, 515, 585))
    ],
)

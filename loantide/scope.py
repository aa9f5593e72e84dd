"""Default study scope: date ranges, states and predictors."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"period starts on {self.first}, after its end on {self.last}"
            )

    def days(self) -> list[date]:
        """Return all dates from `first` to `last`, inclusive."""
        return [
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        ]


NEWS_PERIOD = Period(date(2013, 4, 1), date(2016, 5, 8))
PANEL_PERIOD = Period(date(2007, 1, 1), date(2016, 5, 1))

# Postal codes of the 50 US states, sorted by state name. DC and the territories are excluded.
STATES = tuple(
    "AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO "
    "MT NE NV NH NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY".split()
)

# The predictors of repayment, in model order.
BORROWER_PREDICTORS = (
    "term",
    "len_title",
    "loan_amnt",
    "lfrac_inc",
    "ifrac_inc",
    "dti",
    "len_cr_history",
    "inq_last_6mths",
    "revol_bal",
    "revol_util",
    "total_acc",
    "open_acc",
    "sub_grade",
)
ECONOMY_PREDICTORS = (
    "unemp_d1_l2",
    "unemp_l2",
    "hpi_d1_l2",
    "hpi_l2",
    "inc_l2",
    "ratio",
)
NEWS_PREDICTORS = ("tone",)
PREDICTORS = BORROWER_PREDICTORS + ECONOMY_PREDICTORS + NEWS_PREDICTORS

SEED = 42

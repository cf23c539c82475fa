"""Feed definitions: sheet schemas and the rules for updating existing rows."""

from claimdock.feeds.filters import HasNumber, RowFilter, TextEndsWith, TextEquals
from claimdock.feeds.motor import (
    BRIEF_FEEDS,
    CLAIM_FEEDS,
    EX_GRATIA,
    SALVAGE_INQUIRY,
    TOTAL_LOSS,
    TOTAL_LOSS_BY_BRANCH,
)
from claimdock.feeds.rules import (
    NEWEST_MAIL_WINS,
    SENDER_AND_TIME_DIFFER,
    GreatestWins,
    Guard,
    UpdateRule,
    all_differ,
)
from claimdock.feeds.spec import AMOUNT, DATE, TEXT, Feed, Field

__all__ = [
    "AMOUNT",
    "BRIEF_FEEDS",
    "CLAIM_FEEDS",
    "DATE",
    "EX_GRATIA",
    "NEWEST_MAIL_WINS",
    "SALVAGE_INQUIRY",
    "SENDER_AND_TIME_DIFFER",
    "TEXT",
    "TOTAL_LOSS",
    "TOTAL_LOSS_BY_BRANCH",
    "Feed",
    "Field",
    "GreatestWins",
    "Guard",
    "HasNumber",
    "RowFilter",
    "TextEndsWith",
    "TextEquals",
    "UpdateRule",
    "all_differ",
]

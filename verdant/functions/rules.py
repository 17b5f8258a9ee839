"""Business rule tables of the membership pipeline.

Everything here is default configuration: operators take these as arguments
so a caller can pass their own lists. Order matters in the two classification
lists because the first matching rule wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

# Default run time of the pipeline and the date of the older history extract.
AS_OF = datetime(2025, 8, 2, 12, 0, 0)
HISTORY_AS_OF = datetime(2025, 7, 1, 0, 0, 0)
NEXT_AS_OF = datetime(2025, 9, 2, 12, 0, 0)
CALENDAR_START = date(2020, 1, 1)
# First day of the store's visit log.
VISITS_START = date(2023, 1, 1)

# Plan rules: case-sensitive substring of the subject -> plan label, first hit wins.
TYPE_RULES: tuple[tuple[str, str], ...] = (
    ("Trial Membership - ", "2 mo trial"),
    ("Zucchini Plan -", "6 mo trial"),
    ("to Zucchini Plan", "6 mo trial"),
    ("Lettuce Plan -", "lettuce"),
    ("Avocado Plan -", "avocado"),
    ("to Avocado Plan", "avocado"),
    ("Park Slope Member -", "park slope"),
    ("Apple Plan -", "apple"),
    ("to Apple Plan", "apple"),
    ("Bushwick Member -", "bushwick"),
    ("Carrot Plan - ", "carrot"),
    ("Household Plan - ", "household"),
    ("to Lettuce Plan", "lettuce"),
    ("to Carrot Plan", "carrot"),
    ("to Bushwick Member", "bushwick"),
    ("Central Brooklyn Food Co-op Member", "central brooklyn"),
)

# Status rules: case-sensitive substring of the subject -> status label, first hit wins.
STATUS_RULES: tuple[tuple[str, str], ...] = (
    ("Active to General Leave", "general leave"),
    ("to Cancelled", "cancelled"),
    ("General Leave to New", "winback"),
    ("New to Expired", "trial expiration"),
    ("to Deactivated", "deactivated"),
    ("Deactivated to General Leave", "general leave"),
    ("Deactivated to Expired", "trial expiration"),
    ("to Expired", "trial expiration"),
    ("Cancelled to Active", "winback"),
    ("Active to Reactivated", "technical reactivation"),
    ("to Parental Leave", "parental leave"),
    ("General Leave to Active", "winback"),
    ("Cancelled to Re-activated", "winback"),
    ("to General Leave", "general leave"),
    ("Deactivated to Re-activated", "winback"),
    ("Deactivated to Active", "winback"),
    ("to Medical Leave", "medical leave"),
    ("General Leave to Re-activated", "winback"),
    ("Medical Leave to Re-activated", "winback"),
    ("Expired to Active", "trial conversion"),
    ("Parental Leave to Active", "winback"),
    ("Expired to New", "trial conversion"),
    ("Active to Re-activated", "technical reactivation"),
    ("Disability Leave to Active", "winback"),
    ("Active to Care Giving Leave", "care giving leave"),
    ("Active to New", "technical activation"),
    ("Expired to Re-activated", "trial conversion"),
    ("New to Re-activated", "technical reactivation"),
    ("Medical Leave to Active", "winback"),
    ("Care Giving Leave to Active", "winback"),
    ("Re-activated to New", "technical activation"),
    ("Parental Leave to Re-activated", "winback"),
    ("Active to Disability", "disability leave"),
    ("Deactivated to New", "technical reactivation"),
    ("Active to Suspended", "suspended"),
    ("Suspended to Active", "winback"),
    ("Suspended to Re-activated", "winback"),
)

# Bookkeeping subjects dropped before classification (whole-string match).
NOISE_SUBJECTS = (
    "Status changed from New to Active",
    "Status changed from Pending to New",
    "Status changed from Re-activated to Active",
)

SIGNUP = "Membership Signup"
TYPE_CHANGE = "Change Membership Type"
STATUS_CHANGE = "Change Membership Status"
TYPE_ACTIVITIES = (SIGNUP, TYPE_CHANGE)
STATUS_ACTIVITIES = (STATUS_CHANGE,)

TRIALS = ("2 mo trial", "6 mo trial")
FULL = ("lettuce", "carrot", "household", "avocado", "apple")
PARTNER = ("park slope", "bushwick", "central brooklyn")

# Journey states.
ACTIVE = (
    "initial enrollment",
    "winback",
    "technical activation",
    "technical reactivation",
    "technical re-activation",
)
TEMPORARY = ("parental leave", "medical leave", "care giving leave", "disability leave")
REVOKED = ("cancelled", "deactivated", "deactivate", "suspended")
LEAVES = ("general leave", "parental leave", "medical leave", "care giving leave", "disability leave")
INACTIVE = ("cancelled", "deactivate", "deactivated", "suspended") + LEAVES
# States counted as inactive in the daily winback series.
WINBACK_SERIES_INACTIVE = ("deactivated", "parental leave", "medical leave", "care giving leave")
LABELLED_WINBACK = ("winback", "technical activation", "technical re-activation")

# Single journey rows whose status text is one of these become 'deactivate'.
SINGLE_RECORD_ENDINGS = ("cancelled", "deactivated", "general leave", "expired")

# Tier rank of membership-report plan names.
TIER_RANKS: tuple[tuple[str, int], ...] = (
    ("Trial Membership", 0),
    ("Zucchini Plan", 1),
    ("Lettuce Plan", 2),
    ("Carrot Plan", 2),
    ("Apple Plan", 2),
    ("Avocado Plan", 2),
)

# Coarse buckets: first word found in activity_calc of a full-plan row -> bucket.
BUCKET_WORDS: tuple[tuple[str, str], ...] = (
    ("leave", "membership_leave"),
    ("suspend", "membership_suspend"),
    ("activation", "membership_activation"),
    ("deactivate", "membership_deactivate"),
    ("enrollment", "membership_enrollment"),
    ("winback", "membership_winback"),
    ("cancell", "membership_cancel"),
)

# Fixed balance pairs as (balance, current state, previous state).
BALANCE_PAIRS: tuple[tuple[str, str, str], ...] = (
    ("leave", "general leave", "general leave"),
    ("leave", "general leave", "technical activation"),
    ("leave", "general leave", "technical reactivation"),
    ("leave", "general leave", "winback"),
    ("leave", "general leave", "initial enrollment"),
    ("leave", "medical leave", "medical leave"),
    ("leave", "medical leave", "winback"),
    ("leave", "parental leave", "parental leave"),
    ("leave", "parental leave", "technical activation"),
    ("leave", "care giving leave", "care giving leave"),
    ("active", "initial enrollment", "initial enrollment"),
    ("active", "technical activation", "technical activation"),
    ("active", "technical reactivation", "technical reactivation"),
    ("active", "initial enrollment", "None"),
    ("active", "winback", "None"),
    ("winback", "winback", "winback"),
    ("winback", "winback", "cancelled"),
    ("winback", "winback", "medical leave"),
    ("winback", "winback", "general leave"),
    ("winback", "winback", "deactivated"),
    ("winback", "winback", "suspended"),
    ("winback", "technical reactivation", "winback"),
    ("suspended", "cancelled", "technical activation"),
    ("suspended", "cancelled", "winback"),
    ("suspended", "cancelled", "initial enrollment"),
    ("suspended", "suspended", "suspended"),
    ("suspended", "suspended", "winback"),
    ("suspended", "deactivated", "initial enrollment"),
    ("reactivated", "technical activation", "parental leave"),
    ("reactivated", "technical activation", "general leave"),
    ("reactivated", "technical activation", "cancelled"),
)
BALANCES = ("leave", "active", "winback", "suspended", "reactivated")

# Trial lengths: days of a '6 mo trial', and of a '2 mo trial' before and after the policy date.
SIX_MONTH_TRIAL_DAYS = 180
TWO_MONTH_TRIAL_DAYS_BEFORE = 30
TWO_MONTH_TRIAL_DAYS_AFTER = 60
TRIAL_POLICY_CHANGE = datetime(2021, 12, 20, 0, 0, 0)


@dataclass(frozen=True)
class Rules:
    """The rule set handed to the classification and journey operators."""

    type_rules: tuple[tuple[str, str], ...] = TYPE_RULES
    status_rules: tuple[tuple[str, str], ...] = STATUS_RULES
    noise_subjects: tuple[str, ...] = NOISE_SUBJECTS
    full: tuple[str, ...] = FULL
    partner: tuple[str, ...] = PARTNER
    trials: tuple[str, ...] = TRIALS


DEFAULT_RULES = Rules()

"""The engagement timeline and the referral, cohort and outcome reports built on it."""

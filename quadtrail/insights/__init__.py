"""Analytics that derive decision-support metrics from the timeline and reports."""

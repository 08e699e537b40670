"""Tables for the investment report: rankings, profiles, charts and recommendations."""

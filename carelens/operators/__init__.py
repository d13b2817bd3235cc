"""DataFrame transformations: each takes DataFrames (and an as-of date) and
returns a DataFrame without triggering any action."""

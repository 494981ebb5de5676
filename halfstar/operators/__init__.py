"""DataFrame transformations for preparing, auditing, splitting and summarizing ratings."""

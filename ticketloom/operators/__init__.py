"""DataFrame transformations for cleaning, audits and analyses."""

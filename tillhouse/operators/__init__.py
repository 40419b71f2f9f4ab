"""DataFrame transformations: cleaning, the star schema, marts, audits and reports."""

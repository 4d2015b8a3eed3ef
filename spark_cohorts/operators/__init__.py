"""DataFrame-to-DataFrame operators of the star schema, cohorts, risk features and checks."""

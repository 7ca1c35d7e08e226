"""DataFrame-to-DataFrame operators shared by the feature recipes."""

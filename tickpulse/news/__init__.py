"""News scoring pipeline: sentiment classifiers, ticker mapping and scoring jobs for landed headlines."""

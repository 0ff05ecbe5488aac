"""Feature engineering, training and scoring for models built on the ledger."""

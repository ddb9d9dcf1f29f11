"""Detection of duplicate lines and near-duplicate documents."""

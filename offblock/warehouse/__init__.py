"""Star schema loading, daily marts and incremental maintenance."""

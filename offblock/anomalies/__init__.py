"""Detection and diagnosis of anomalies in each airport's daily departure delays."""

"""Output sinks: tables, keyed tables, message folders, Kafka and shared scratch space."""

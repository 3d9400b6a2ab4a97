"""The clinical jobs, layer by layer: bronze parsing, silver conformance, gold KPIs."""

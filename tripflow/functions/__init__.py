"""Column-level building blocks: rules, time parts, exact money measures, labels."""

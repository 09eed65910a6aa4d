"""Production model monitoring: accuracy, fairness and data drift."""

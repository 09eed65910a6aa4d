"""Reports built on the marts: business metrics, dashboard panels, BI tables and exploratory analysis."""

"""The four standard reports, their drill-down views, and report publishing."""

"""Jobs that fit models to the results: ability estimation, forecasting, segmentation, recommendation and matching."""

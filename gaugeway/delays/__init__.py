"""Flight delay statistics, feature engineering and a schedule-based decision tree classifier."""

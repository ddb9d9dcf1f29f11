"""Models trained on the reading log. Only their coefficients are collected to the driver."""

"""Settlement jobs for delivery contractors: withholdings and performance reports."""

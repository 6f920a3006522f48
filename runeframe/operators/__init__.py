"""DataFrame-in, DataFrame-out operators. No operator collects data to the driver."""

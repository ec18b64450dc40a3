"""Client billing for deliveries, per dispatch and per location, with supporting reports."""

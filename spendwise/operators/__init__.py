"""DataFrame-to-DataFrame operators: cleaning, calendar, allocation,
encoding, validation and modelling."""

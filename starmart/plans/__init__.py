"""Multi-step jobs over the warehouse: nightly build, validation, refresh and views."""

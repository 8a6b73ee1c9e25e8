"""Approximate reports that use bounded-size summaries with a documented error."""

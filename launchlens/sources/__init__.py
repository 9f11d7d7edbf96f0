"""Reading and landing the dashboard's inputs, and the published snapshot store."""

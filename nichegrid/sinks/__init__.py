"""Writers for tables, JSON documents and images. Executors write directly to shared storage."""

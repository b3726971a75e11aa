"""Pipeline health monitoring based on Kafka topics, service logs and dead letters."""

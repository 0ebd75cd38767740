"""Readers and writers: message logs, MQTT inboxes, gateway logs and the versioned store."""

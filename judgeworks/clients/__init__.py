"""How tasks talk to chat models: the client interface, a hosted client and offline stand-ins."""

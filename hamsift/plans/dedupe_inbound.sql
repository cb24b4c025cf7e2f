SELECT DISTINCT msg_id, sender, sent_at, received_at, logged_at, body FROM sms_inbound

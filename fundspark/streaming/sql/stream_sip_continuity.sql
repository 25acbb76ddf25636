SELECT * FROM sip_investors
